"""Price models: fitting, tuning, exporting, scoring and explaining."""
