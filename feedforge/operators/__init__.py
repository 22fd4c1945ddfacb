"""DataFrame operators. All tolerate key skew, and none read or write tables of their own."""
