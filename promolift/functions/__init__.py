"""Column expressions for UTC dates, monetary amounts, segment labels, hashes and tail probabilities."""
