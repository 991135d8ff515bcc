"""Jobs that write the datasets and register them as tables."""
