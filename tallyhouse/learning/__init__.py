"""Small models fitted with MLlib and scored as plain column expressions, and their evaluation."""
