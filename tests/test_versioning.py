import hashlib
import json
import os
import shutil
import tempfile
from datetime import datetime, timezone

import pytest

from churnlens.plans import versioning

SOURCES = ("demographics", "locations", "services", "population", "churn_status")


@pytest.fixture(scope="module")
def folder(data_root):
    src = os.path.join(data_root, "sf0.001")
    dst = os.path.join(tempfile.mkdtemp(prefix="churnlens-files-"), "snapshot")
    os.makedirs(dst)
    for t in SOURCES:
        shutil.copyfile(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    with open(os.path.join(dst, "unrelated.txt"), "w") as fh:
        fh.write("not a declared source")
    return dst


def _expected(folder):
    out = {}
    for t in SOURCES:
        p = os.path.join(folder, f"{t}.parquet")
        with open(p, "rb") as fh:
            out[f"{t}.parquet"] = hashlib.sha256(fh.read()).hexdigest()
    return out


def _version(digests):
    text = "".join(name + digests[name] for name in sorted(digests))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_checksums_and_version(spark, folder):
    want = _expected(folder)
    got = {r.name: r.sha256 for r in versioning.file_checksums(spark, folder).collect()}
    assert got == want
    row = versioning.dataset_version(spark, folder).collect()[0]
    assert row.n_files == 5 and row.dataset_version == _version(want)


def test_inventory(spark, folder):
    rows = {r.name: r for r in versioning.file_inventory(spark, folder).collect()}
    assert set(rows) == {f"{t}.parquet" for t in SOURCES}
    for name, r in rows.items():
        p = os.path.join(folder, name)
        assert r.relative_path == "snapshot/" + name
        assert r.size_bytes == os.path.getsize(p)
        stamp = datetime.fromisoformat(r.modified_at_utc)
        assert stamp.tzinfo is not None and stamp.utcoffset().total_seconds() == 0
        assert abs(stamp.timestamp() - os.path.getmtime(p)) < 1.0


def test_version_laws(spark, folder):
    base = versioning.dataset_version(spark, folder).collect()[0].dataset_version
    os.utime(os.path.join(folder, "population.parquet"), (0, 0))
    assert versioning.dataset_version(spark, folder).collect()[0].dataset_version == base
    changed = os.path.join(tempfile.mkdtemp(prefix="churnlens-files-"), "other")
    shutil.copytree(folder, changed)
    with open(os.path.join(changed, "population.parquet"), "ab") as fh:
        fh.write(b"\0")
    assert versioning.dataset_version(spark, changed).collect()[0].dataset_version != base
    empty = os.path.join(tempfile.mkdtemp(prefix="churnlens-files-"), "empty")
    shutil.copytree(folder, empty)
    open(os.path.join(empty, "population.parquet"), "wb").close()
    got = {r.name: r.sha256 for r in versioning.file_checksums(spark, empty).collect()}
    assert got["population.parquet"] == hashlib.sha256(b"").hexdigest()


def test_missing_file_is_an_error(spark, folder):
    gone = os.path.join(tempfile.mkdtemp(prefix="churnlens-files-"), "gone")
    shutil.copytree(folder, gone)
    os.remove(os.path.join(gone, "services.parquet"))
    with pytest.raises(Exception):
        versioning.file_checksums(spark, gone).collect()


def test_manifest_written_with_sorted_keys(spark, folder):
    out = os.path.join(tempfile.mkdtemp(prefix="churnlens-manifest-"), "nested", "manifest")
    df = versioning.dataset_version_manifest(spark, folder, out)
    row = df.collect()[0]
    want = _expected(folder)
    assert row.dataset_name == "telco-customer-churn"
    assert row.dataset_version == _version(want)
    assert [f.name for f in row.files] == sorted(want)
    assert {f.name: f.sha256 for f in row.files} == want
    parts = [p for p in os.listdir(out) if p.endswith(".json")]
    text = open(os.path.join(out, parts[0]), encoding="utf-8").read().strip()
    doc = json.loads(text)
    assert list(doc) == sorted(doc)
    assert all(list(f) == sorted(f) for f in doc["files"])


def _folder_digest(files):
    text = "".join(path + hashlib.sha256(data).hexdigest() for path, data in sorted(files.items()))
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_folder_sources_fold_their_part_files(spark, folder):
    parts = {"a.parquet": b"one", "b/part 2.parquet": b"two", "b/k=1/c": b"", "ä.parquet": b"three", "Z": b"\0" * 99}
    hidden = {"_SUCCESS": b"", ".crc": b"x", "_tmp/part": b"y", "b/.part": b"z"}

    def build(parts):
        root = os.path.join(tempfile.mkdtemp(prefix="churnlens-files-"), "parts")
        shutil.copytree(folder, root)
        os.remove(os.path.join(root, "services.parquet"))
        for name, data in (parts | hidden).items():
            path = os.path.join(root, "services.parquet", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "wb") as fh:
                fh.write(data)
        return root

    root = build(parts)
    out = os.path.join(tempfile.mkdtemp(prefix="churnlens-manifest-"), "manifest")
    got = {r.name: r for r in versioning.source_manifest(spark, root, out).collect()}
    services = got["services"]
    assert (services.n_files, services.size_bytes, services.sha256) == (5, 110, _folder_digest(parts))
    single = {name.removesuffix(".parquet"): digest for name, digest in _expected(folder).items()}
    want = single | {"services": services.sha256}
    assert {name: r.sha256 for name, r in got.items()} == want
    assert {r.dataset_version for r in got.values()} == {_version(want)}
    listed = spark.read.json(out).where("name = 'services'").collect()
    assert {r.relative_path: r.size_bytes for r in listed} == {name: len(data) for name, data in parts.items()}

    # The same rule holds for the single-file reports.
    assert {r.name: r.sha256 for r in versioning.file_checksums(spark, root).collect()}["services.parquet"] == services.sha256
    assert {r.name: r.size_bytes for r in versioning.file_inventory(spark, root).collect()}["services.parquet"] == 110

    version = lambda parts: versioning.source_manifest(spark, build(parts)).first().dataset_version
    base = services.dataset_version
    assert version(parts) == base
    renamed = {("z" if name == "Z" else name): data for name, data in parts.items()}
    for changed in (parts | {"Z": b"\1" * 99}, parts | {"new": b""}, dict(list(parts.items())[1:]), renamed):
        assert version(changed) != base
