"""Table readers with declared schemas, the market-document decoder and the fetcher."""
