"""Plans that chain the operators into the wallet job's layers."""
