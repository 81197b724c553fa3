"""Jobs over a data folder, one function per query, with the reference SQL that tests them."""
