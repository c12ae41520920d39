"""Column-level helpers: dates, money, text cleaning, batch stamps, latest images."""
