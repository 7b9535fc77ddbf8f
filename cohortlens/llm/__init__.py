"""Jobs that turn a crawled text collection into training data: filtering,
de-duplication, decontamination, tokenising, packing and sharding."""
