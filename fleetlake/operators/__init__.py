"""DataFrame -> DataFrame operators: decoding, encoding, ordered scans, trips."""
