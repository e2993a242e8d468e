"""Rating prediction models: fitting, scoring, tuning, saving and loading."""
