"""Readers for the order export, till reports, the order feed and the dimensions."""
