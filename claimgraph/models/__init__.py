"""Models trained on claims data: fraud risk, anomaly detection, peer groups, expected payments and latent factors."""
