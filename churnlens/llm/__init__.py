"""Jobs that turn raw crawls into training data: cleaning, matching, packing."""
