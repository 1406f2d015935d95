-- Listing URL of every listed community.
SELECT seed_pos, community, 'https://forum.example/r/' || community AS url
FROM communities
