"""DataFrame-to-DataFrame building blocks: validation, decoding, schedule, summary, scoring."""
