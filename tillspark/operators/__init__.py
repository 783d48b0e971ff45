"""DataFrame-in, DataFrame-out operators for the shop's reports and changes."""
