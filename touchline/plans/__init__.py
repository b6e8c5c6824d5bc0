"""Multi-step jobs that write to a warehouse and can be restarted after an interruption."""
