"""Jobs: compositions of sources, operators and expressions into outputs."""
