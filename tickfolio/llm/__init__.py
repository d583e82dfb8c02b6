"""Text preprocessing operators for LLM training data. `jobs` applies each operator to a directory of tables."""
