"""DataFrame operators: estimators, exact quantiles and ranks, links, crosstabs, tests."""
