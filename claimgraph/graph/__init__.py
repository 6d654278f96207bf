"""The property graph of providers and procedures, and graph algorithms on its referral network."""
