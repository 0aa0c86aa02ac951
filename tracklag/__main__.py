from tracklag.cli import main

main()
