"""Insert loans, record returns and merge loan changes."""
