"""Structured Streaming jobs: stock alerts, order board, new-order counts,
offline checkout posting and daily sales restatement."""
