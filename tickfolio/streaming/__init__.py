"""Tables that are updated incrementally from streams or scheduled batch loads."""
