"""Multi-step jobs that load, build and maintain warehouse tables. Each job is safe to rerun."""
