"""Multi-stage pipelines that write all of their outputs."""
