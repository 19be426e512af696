"""DataFrame-to-DataFrame operators: decoding, rolling windows, alerts,
statistics, integrity checks, encoding and synthesis."""
