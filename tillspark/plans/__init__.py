"""Jobs: load the shop's tables from a folder and run one report, export or change."""
