SELECT * FROM provider_claims
