"""Multi-step, file-based pipelines: prepare exports, load CSV datasets and run a full refresh."""
