"""Volatility models, fitted and applied in parallel across tickers."""
