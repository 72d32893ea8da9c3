"""Business logic for each pipeline stage, as DataFrame transformations with no table I/O."""
