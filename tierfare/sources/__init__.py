"""Readers: the parcel extract, the lookup sheets, raw CSV lines and saved query results."""
