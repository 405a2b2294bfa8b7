"""Jobs that clean, deduplicate, filter, mix and encode text for training language models."""
