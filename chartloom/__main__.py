from chartloom.cli import main

main()
