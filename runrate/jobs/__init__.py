"""Jobs that write data: loading raw tables, publishing results and refreshing stored tables."""
