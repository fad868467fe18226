"""General-purpose DataFrame operators that keep tasks small when keys are skewed."""
