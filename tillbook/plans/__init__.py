"""End-to-end compositions of the operators, one per report or job output."""
