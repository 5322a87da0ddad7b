"""Where data comes from and goes to: landing folders, feeds, table stores, JDBC."""
