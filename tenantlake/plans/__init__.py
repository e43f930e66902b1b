"""Multi-step workflows that orchestrate reads, writes and logging on the data lake."""
