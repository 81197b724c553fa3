"""DataFrame operators: cleaning, star schema, reports, dated views, profiling, segmentation, sketches, export parsing, corrections, publishing."""
