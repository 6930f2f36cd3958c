"""Market basket analysis: association rules, frequent itemsets, product families and centrality."""
