"""Rule-based fraud screens. Each flags a pattern that an investigator can verify manually."""
