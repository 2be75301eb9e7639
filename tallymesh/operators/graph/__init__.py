"""Graph algorithms on edge lists with numeric ids: triangles, colouring, components, PageRank."""
