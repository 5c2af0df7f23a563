"""Column functions: date parsing and formatting, safe text parsing, labels and count verdicts."""
