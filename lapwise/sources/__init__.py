"""Readers for passings, raw CSV lines, landed poller files, the wide timing export and the name registry."""
