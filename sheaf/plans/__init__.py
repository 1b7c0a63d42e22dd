"""Jobs that emit plans: DataFrames of ``action, path, target, reason``; nothing is renamed or deleted."""
