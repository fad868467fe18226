"""Graph analysis of collaborations between people and relationships between films."""
