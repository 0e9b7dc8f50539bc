"""Writers: sharded index text and four-decimal vector text."""
