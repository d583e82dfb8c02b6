"""Statistical models fitted to returns and risk metrics."""
