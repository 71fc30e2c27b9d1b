"""Analytics transformations on DataFrames of transfers, records, accounts and orders."""
