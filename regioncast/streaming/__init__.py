"""The keyed message protocol: publishing tables, decoding messages, loads and retraining."""
