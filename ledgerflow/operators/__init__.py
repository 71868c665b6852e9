"""DataFrame operators of the wallet job: versions, conforming, enrichment,
validation, fact and marts, risk signals, quality checks and analytics."""
