"""DataFrame-to-DataFrame operators for ticks and portfolios."""
