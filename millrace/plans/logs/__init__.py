"""Parsing, validation and standalone analysis of the shop's web, cart and purchase logs."""
