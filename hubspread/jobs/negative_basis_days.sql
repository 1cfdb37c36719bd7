-- uses: forward_basis
SELECT * FROM forward_basis WHERE basis < -20
