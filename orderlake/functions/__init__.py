"""Column functions: order time parsing, money sums, message framing."""
