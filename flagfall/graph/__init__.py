"""Graph algorithms as joins and aggregations over an edge table (src, dst), and the zone graphs they run on."""
