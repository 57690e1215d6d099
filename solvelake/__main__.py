from solvelake.cli import main

main()
