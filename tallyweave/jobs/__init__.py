"""Jobs that take input DataFrames and maintain result tables under an output directory."""
