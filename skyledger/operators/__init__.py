"""Generic DataFrame operators, parameterized by keys and columns, with no weather logic."""
