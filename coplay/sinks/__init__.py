"""Output sinks: restartable tables, the recommendation store and its exports."""
