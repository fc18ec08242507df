"""DataFrame transforms: pages and links, edge aggregates, PageRank."""
