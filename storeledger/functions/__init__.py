"""Column-level building blocks: names and schemas, strict dates, decimal amounts, exact quantiles."""
