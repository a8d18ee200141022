"""Stored tables that loads add to, replace and merge while others read them."""
