"""Sale forecasting model families and their backtests."""
