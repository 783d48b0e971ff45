"""Reading the shop's tables, backups and CSV exports."""
