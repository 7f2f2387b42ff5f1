"""Column builders: text handling and the label rules."""
